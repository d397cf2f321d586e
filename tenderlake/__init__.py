"""tenderlake: Spark jobs that turn flat public-procurement tables into nested, publishable
Open Contracting (OCDS) releases, plus a loader for regional risk indicators with their geography
and indicator hierarchies.

Families of jobs:

* ``tenderlake.plans.notices`` - tender-notice sheets cleaned, recoded and nested into releases,
  packaged per publication year.
* ``tenderlake.plans.purchases`` - city purchasing reports: totals, lookups, quotes, fan-out.
* ``tenderlake.plans.selectors`` - the four wide selector views over the purchasing reports.
* ``tenderlake.plans.releases`` - purchasing releases folded without materialising the join
  product, packaged and published.
* ``tenderlake.plans.risk`` - geography layers, indicator catalogue and monthly indicator values.
* ``tenderlake.streaming.po_totals`` - per-document order totals maintained from a stream.
"""

__version__ = "0.1.0"
