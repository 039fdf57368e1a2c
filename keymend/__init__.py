"""keymend: duplicate-row repair for a property store and its audit log, on Spark.

An application fault stored second (sometimes third) copies of dictionary rows and later
rows started to point at the copies.  keymend finds the copies, maps every copy to the row
it copies, carries those mappings through foreign keys and composite unique keys, removes
the copies and reports what changed, all as DataFrame plans that Spark distributes.

Layout:

* ``keymend.operators`` - table-agnostic DataFrame operators (duplicate detection, SQL
  ``NOT IN`` with its NULL rules, key remapping, deletion, multiset comparison).
* ``keymend.plans`` - the repair steps, the whole repair job, checks and reports.
* ``keymend.sources`` - reading and checking the seven tables, publishing snapshots.
* ``keymend.functions`` - small Column helpers shared by the plans.
"""

__version__ = "0.1.0"
