"""DataFrame transformations that turn report rows into KPIs, scores and alerts."""
