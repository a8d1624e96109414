"""Data quality audits of what the build drops or keeps, since it enforces no key constraints."""
