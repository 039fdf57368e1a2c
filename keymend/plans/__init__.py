"""The repair of the property store, built from the operators.

* ``steps`` - each repair step as a function of DataFrames.
* ``repair`` - :class:`RepairPlan` wiring the steps, the unique-key check, the change
  summary and publishing (:func:`repair_store`).
* ``jobs`` - whole-store jobs: mappings for review, change log, rerun, fixpoint, resume.
* ``checks`` - checks before and after the repair.
* ``reports`` - reports over the repaired store.
* ``review`` - what is hot, when the fault struck, and the change set for the database.
* ``queries`` - every query as ``fn(spark, source) -> DataFrame``.
* ``reference_sql`` - the same queries stated in plain SQL, for tests against DuckDB.
"""
