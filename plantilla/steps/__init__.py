"""Individual load and generator steps, each run in isolation over full source tables.

Use them to trace an unexpected result back to the step that produced it.
"""
