"""Descriptive analyses of the ticket fact table: trends, places, patrols and sketches."""
