"""Batch jobs for contacts, places, technologies and CRM mappings."""
