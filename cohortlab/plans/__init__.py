"""The study's jobs, composed from the operators: cohort, outcomes, summaries, tests and models."""
