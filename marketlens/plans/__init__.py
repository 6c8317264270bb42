"""Query plans built from the operators: reports, customer scoring, models and the batch job."""
