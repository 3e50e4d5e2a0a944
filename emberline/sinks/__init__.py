"""Writers for delimited, JSON, columnar, routed, bucketed and packed output."""
