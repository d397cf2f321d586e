"""Jobs: each public function of (spark, tables_dir) builds one result DataFrame.

A job may ship a reference SQL statement beside its code (``<job>.sql``); see
:mod:`tenderlake.reference`.
"""
