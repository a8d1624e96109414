"""A Spark warehouse and analytics library for esports fantasy leagues."""
