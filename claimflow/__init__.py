"""claimflow: Spark jobs for a telemedicine consultation and insurance-claim warehouse.

The package reconciles insurer discharge and invoice feeds across a consultation id
migration, enriches consultations with patient, payor and funnel attributes, resolves
insurer names, cleans free-text ICD-10 diagnosis codes, flags suspicious repeat visits
and publishes one reporting table with a row per consultation.

Layout:

* ``sources``   - declared schemas, table readers and the run-scoped table store.
* ``functions`` - Column expressions that need care (whitespace trim, JSON scalars, ...).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks grouped by domain.
* ``plans``     - the jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["__version__"]
__version__ = "0.2.0"
