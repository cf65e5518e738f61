"""End-to-end batch jobs that compose sources, operators and sinks and write to the given output directories."""
