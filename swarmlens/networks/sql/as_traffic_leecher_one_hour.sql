SELECT * FROM hourly_leecher_traffic WHERE hour = 20
