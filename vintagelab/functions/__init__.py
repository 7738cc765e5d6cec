"""Column builders: rule matchers, cohort measures and calendar helpers."""
