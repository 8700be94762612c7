"""Jobs of each domain: marketplace (commerce, quality, sales), activity
tracker and studies (panel, trial)."""
