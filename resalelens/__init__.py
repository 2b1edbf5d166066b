"""resalelens: Spark jobs and reports for second-hand fashion marketplace listings.

Landed search pages and exported CSV lines become one typed listing table; reports answer
pricing questions over it. Every operator is a function from DataFrames to a DataFrame built
from Spark built-ins, so Catalyst plans the whole job and the work scales with the cluster.
"""

__version__ = "0.1.0"
