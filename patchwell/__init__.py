"""patchwell: validated, audited merges of contact corrections into patient master data on Spark.

A correction batch (uploaded CSV lines or form entries) names patients by an external treatment
number and supplies a new phone, address and/or birthdate. The library resolves the number,
validates each field on its own, skips values that already match the record, retires and appends
versioned phone and address rows, overwrites birthdates, and reports what happened. Every step is
a DataFrame transformation, so the same code runs on a laptop and on a large cluster.
"""

from patchwell.config import RunConfig, Status

__all__ = ["RunConfig", "Status"]
