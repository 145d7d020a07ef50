"""DataFrame operators: ordering, coding, profiling, drift, sampling, evaluation, models."""
