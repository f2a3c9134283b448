"""Build the star schema from raw trip records: deduplication, cleaning, five dimensions and the fact table.

The library uses these terms consistently:

* a *record* is a raw row, before deduplication;
* a *trip* is the record kept for a ``ride_id`` after deduplication, with all null ids treated as one key;
* a *ride* is a trip with a non-null ``ride_id``.
"""
