"""Statistics on the county panel: the strength and uncertainty of the association shown in the maps."""
