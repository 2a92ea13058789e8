"""boardlens: station display-quality analytics on Spark.

Reads raw snapshots of railway station arrival (TGA) and departure (TGD)
boards, validates them, rebuilds each train call's timeline at each station
(a *cycle*) and measures how well passengers were informed: how early the
final platform was shown, when delays and cancellations were announced and
how often the platform changed.  Everything is expressed as DataFrame
transformations so that Catalyst plans one shuffle per cycle key.
"""

from boardlens.settings import Settings

__all__ = ["Settings"]
