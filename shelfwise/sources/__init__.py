"""Reading the ERP extract, lake layers, publishing sinks and the import log."""
