"""Job plans: the seven cohort marts, reports, refresh, export and models."""
