"""Multi-step jobs: the cleaning job and the dashboard's batch answers."""
