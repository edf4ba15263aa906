"""leaseline: a Spark-native rental-listings warehouse.

Cleans raw listing feeds into typed listings, gates loads with schema,
business-rule and volume checks, loads a catalog table, builds a star schema
(staging, property-type and suburb dimensions, listing fact, suburb price
mart), tests it, and answers dashboard questions. Every step is a function
from DataFrames to a lazy DataFrame that runs on Spark at any scale.
"""

__version__ = "0.1.0"
