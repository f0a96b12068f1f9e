"""seedsight: Spark-native analysis of seeded knockout tournaments.

The library cleans season-level game, seed and team-statistics tables,
reconciles team names across two sources, labels rounds and upsets, turns
each game into underdog-minus-favourite features, profiles those features,
and clusters underdog games into described archetypes.  Every step is a
``DataFrame -> DataFrame`` function so Catalyst plans the whole job and the
work is spread over the cluster.
"""

__all__ = ["schemas", "features"]
