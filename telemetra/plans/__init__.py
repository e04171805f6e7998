"""End-to-end jobs: the analytics job, the control job, history and reports."""
