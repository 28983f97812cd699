"""Live forms of the ranking jobs on Structured Streaming, restartable from checkpoints."""
