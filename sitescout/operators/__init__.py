"""DataFrame operators: matching, resolution, scoring, signals, quality, leads and exports."""
