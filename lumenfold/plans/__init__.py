"""Analyses per data domain: trips, trip-feed upkeep, films, the raw film feed, cars, HR and stocks."""
