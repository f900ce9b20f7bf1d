"""Run log processing: run and package summaries, audits, forecasts and retention.

A *run* is one execution of a project, which executes its packages sequentially. Rows with the same
``log_id`` are duplicates and are counted once, except by retention, which keeps or deletes each row.
"""
