"""quotelens: wholesale produce price-quote analytics on Apache Spark.

Raw quote lines are cleaned into a typed quotes table
(:mod:`quotelens.sources.quotes`), analysed by DataFrame functions in
:mod:`quotelens.plans`, and written by the sinks in :mod:`quotelens.sinks`.
:mod:`quotelens.jobs` runs each analysis over a folder of input tables, and
:mod:`quotelens.streaming` keeps results current as lines land.
"""

__version__ = "0.1.0"
