"""End-to-end batch jobs and runners that apply them to a folder of input tables."""
