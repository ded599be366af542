"""Multi-step jobs: the daily refresh, staging and publishing."""
