"""Normalise wide student enrolment records into four tables and build reports on them."""
