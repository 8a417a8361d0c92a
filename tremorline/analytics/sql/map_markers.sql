SELECT id, latitude, longitude,
    ${marker_color} AS color,
    concat(
        'Location: ', replace(replace(replace(place, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
        '<br>Region: ', replace(replace(replace(region, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
        '<br>Date: ', replace(strftime(dt, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
        '<br>Magnitude: ', if(isfinite(magnitude), magnitude, NULL),
        '<br>Depth: ', if(isfinite(depth), depth, NULL), ' km'
    ) AS popup
FROM stage_quakes
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
