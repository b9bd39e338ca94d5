"""Query plans: DataFrame-to-DataFrame functions, one per job."""
