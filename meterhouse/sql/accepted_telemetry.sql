-- The readings that the warehouse accepts.
SELECT * FROM placed_readings
WHERE (length(operating_mode) > 20 OR abs(ROUNDED(temperature)) >= 1000 OR abs(ROUNDED(humidity)) >= 1000
       OR abs(ROUNDED(vibration)) >= 1000 OR abs(ROUNDED(pressure)) >= 10000
       OR abs(ROUNDED(power_consumption)) >= 100000000) IS NOT TRUE
