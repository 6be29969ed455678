"""Ingestion of raw records and files into each feed's monthly aggregate."""
