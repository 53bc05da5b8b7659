"""Compositions of the operators into whole runs and named jobs."""
