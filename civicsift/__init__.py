"""civicsift: a PySpark engine for preparing and searching public-sector contact data.

The library loads raw extracts of contacts, the entities they work for, the
technologies those entities use and customers' CRM account mappings; cleans
them; flattens them into one searchable table with a full-text index; answers
substring, numeric, CRM-membership and full-text searches; and profiles raw
tables.  Every operator is a function from Spark DataFrames to a DataFrame, so
Catalyst plans the whole job and the work runs on the executors.

Sub-packages:

* ``sources``   - reading extracts, CSV round trips and the versioned table store
* ``functions`` - column expressions (trimming, date parsing, tokenizing, stemming)
* ``operators`` - cleaning, joins, aggregates, searches, full text, profiling
* ``plans``     - composite jobs: flat and wide tables, refreshes, ad hoc SQL
* ``streaming`` - streaming ingest of contact extracts
"""

__version__ = "0.1.0"
