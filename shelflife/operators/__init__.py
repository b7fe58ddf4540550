"""The catalog's business rules, implemented as DataFrame transformations.

The report operators accept either a single pull or a full archive. If their inputs have a `snapshot_id`
column, each snapshot is processed independently within one query plan; see `pulls.pull_scope_columns`.
"""
