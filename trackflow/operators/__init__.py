"""DataFrame -> DataFrame operators of the trajectory pipeline."""
