"""Models and their distributed training and inference routines."""
