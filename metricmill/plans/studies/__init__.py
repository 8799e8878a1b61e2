"""Industry case studies: music, games, lending, real estate, telecom, oil, taxis and retail."""
