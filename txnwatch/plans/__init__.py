"""Multi-step jobs: the fraud report batch, the dashboard refresh, loads and ad hoc SQL."""
