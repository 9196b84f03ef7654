"""DataFrame -> DataFrame operators: validation, keys, de-duplication, audits."""
