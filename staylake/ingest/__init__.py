"""Load landing zone files into the raw tables, repair bad loads and audit both."""
