"""The sales warehouse: raw (bronze), cleaned (silver) and star-schema (gold) layers."""
