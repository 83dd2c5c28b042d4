"""Readers for landed broker records (batch, file stream, Kafka) and the product registry."""
