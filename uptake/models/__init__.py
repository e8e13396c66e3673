"""Distributed model training: implicit ALS, the token hybrid model and LambdaRank trees."""
