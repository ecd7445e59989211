"""Patients, the services they received and their conditions."""
