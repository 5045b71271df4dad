"""Classifiers for volatile days. Each is trained as a distributed job on its full training set."""
