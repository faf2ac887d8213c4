"""Run a job: ``python -m tablewright --help``."""

from tablewright.cli import main

if __name__ == "__main__":
    main()
