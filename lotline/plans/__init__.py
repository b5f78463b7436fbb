"""Multi-step jobs that build the data lake and keep it up to date."""
