"""Business plans built from the operators: purchase state, snapshots, GMV, history, revenue, quality.

Every function takes and returns DataFrames (or writes to a path it is
given); nothing runs until an action is called on the result.
"""
