"""lakecraft: a PySpark lakehouse library for an electric-vehicle business.

Raw extracts (customers, sales, vehicle catalogue, reviews, charging
stations and sessions, fleet telematics) land as append-only bronze tables.
The library turns them into current-state silver models and gold business
marts, runs data-quality suites that gate a build, answers dashboard
questions, segments customers by RFM with k-means and analyses review text.
Everything is expressed as DataFrame / Spark SQL / MLlib plans so Catalyst
and AQE choose the physical strategy.
"""

__version__ = "0.1.0"
