"""Sales operators: normalize wide export rows into six relational tables and report on them."""
