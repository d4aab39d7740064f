"""Scalable execution strategies: ordering, skew-resistant joins, sharding and checkpointing."""
