"""orbitline: Spark reports over a catalog of Earth-observation satellites.

The catalog is a set of relational extracts: networks, observing systems,
platforms (satellites) and sensing elements (instruments), with bridge tables
and child tables of key dates and organisations.  The package turns those
extracts into coverage timelines, capability matrices, country fleet views,
partner mission inventories and data-quality audits.

Layers:

* ``orbitline.sources``   - typed catalog loading, report envelopes, sinks.
* ``orbitline.functions`` - ``Column`` builders (dates, text, orbits, labels).
* ``orbitline.operators`` - reusable ``DataFrame -> DataFrame`` operators.
* ``orbitline.plans``     - the reports, each a lazy Spark plan.
* ``orbitline.streaming`` - incremental maintenance of key-date tables.
"""

__version__ = "0.1.0"
