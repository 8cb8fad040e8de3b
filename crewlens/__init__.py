"""crewlens: workforce analytics on Spark DataFrames.

Weekly headcount snapshots, loyalty points awards to staff, HR data quality
profiles, attrition drivers (binning and weight of evidence), attrition risk
models and pay-review reports, written as Spark jobs that scale with the data.
"""

__version__ = "0.1.0"
