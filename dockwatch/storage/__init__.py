"""Output tables and scratch storage on the cluster's shared file system."""
