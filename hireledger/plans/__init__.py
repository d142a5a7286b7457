"""Reports, audits and models: DataFrame transformations that do not modify any table."""
