"""Jobs that ingest saved API pages, uploaded files and platform feeds into a warehouse.

Every job writes its rows first, and only then records progress in the run log, a cursor or a
manifest. Writes are idempotent because existing rows are skipped, so a job interrupted at any
point can be safely rerun.
"""
