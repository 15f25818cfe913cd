"""Reports on volume, pricing, weather, facilities, the hub network and customer accounts."""
