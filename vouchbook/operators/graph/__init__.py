"""Graph algorithms on DataFrames with ``bigint`` node IDs.

Every loop materializes its state in the shared directory, so a lost executor costs at most one iteration, and runs until
convergence rather than for a fixed number of iterations.
"""
