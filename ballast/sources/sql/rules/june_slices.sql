SELECT * FROM exposures WHERE year(as_of) = 2014 AND month(as_of) = 6
