"""Multi-step batch jobs that persist their results and are safe to rerun.

Each job takes an `output_dir`. If omitted, it writes to scratch space, which suits a trial run.
"""
